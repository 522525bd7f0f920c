"""Table definitions for a text corpus."""

from __future__ import annotations

from hiremart.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>"}, key=("vec_id",)
)

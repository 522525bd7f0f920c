"""Data mining on skill demand: co-occurring skills, skill and employer clusters, and centrality."""

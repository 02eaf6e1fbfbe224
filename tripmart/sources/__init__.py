"""Reading and writing trip tables: the source, the stored layers, the lake
and the landed feed. These are the only modules that touch storage."""

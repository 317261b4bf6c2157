"""graphcrate: bulk export, restore, copy and delivery of property-graph label tables on Spark.

Modules: ``graph`` (labels, catalog, graphs), ``sources`` (label scans, dump
folders and their text records), ``functions`` (column expressions for the
text forms, typing and version ordering), ``operators`` (binding, typing,
upsert, census, batch delivery), ``sinks`` (CSV dialects, batch files),
``plans`` (whole-graph export, import, copy, catalog and delivery jobs),
``streaming`` (continuous import and upsert) and ``jobs`` (ready-made jobs
over a folder of tables).
"""

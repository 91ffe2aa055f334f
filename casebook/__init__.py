"""casebook: distributed analytics for collections of extracted legal documents.

The package turns a manifest and a folder of raw files into a typed document
table, profiles it, assigns roles, scores redaction markers, detects dictionary
entities and their co-occurrence, parses structured language-model replies and
keeps derived tables current in batch and streaming jobs.

Layout:

* ``functions``  column expressions (length parsing, roles, redaction, entities, JSON checks)
* ``sources``    readers and writers (tables, binary files, CSV, JSON Lines, catalog)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming versions of the jobs that must stay current
"""

__version__ = "0.1.0"

"""DataFrame-to-DataFrame operators, which compose with ``transform``.

Most are lazy. Those that iterate or reuse an expensive intermediate result trigger Spark jobs when
called and materialize that result under ``spark.checkpoint.dir``.
"""

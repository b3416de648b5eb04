"""eventlens: user-behaviour, game, trade and change-log analytics on Spark.

The package is organised by what each layer does:

* ``sources`` and ``sinks`` read and write tables, topics, text and stores;
* ``functions`` holds column expressions (parsers, tokenizers, binary frames);
* ``operators`` holds generic DataFrame operators (joins, ordering, windows, layout);
* ``plans`` holds the domain jobs built from them (web, game, items, application
  log, customer frames, trade monitor, change log, basket features, model, text);
* ``streaming`` runs the same plans as Structured Streaming queries.

Every public function takes and returns DataFrames; table-level jobs take a
``SparkSession`` and the folder that holds the input tables.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]

"""costlens: latency and energy cost analytics for neural-network configurations on Spark.

The package turns benchmark dumps of network configurations measured on hardware devices into
flat measurement tables, profiles them, trains and compares regression models, explains their
errors, recommends configurations under latency and energy budgets, and checks predictions
against field timings from phones. Every job is a DataFrame (or MLlib) plan over whole tables.

Layout:

* ``sources``   -- readers and writers: table scans, nested dump flattening, CSV, JSON manifests.
* ``functions`` -- column expressions: parsers, cost formulas, NULL/NaN hygiene.
* ``operators`` -- DataFrame-to-DataFrame building blocks: filters, splits, ranks, quantiles,
  error statistics, profiles, tiers, recommendations.
* ``models``    -- feature encoding, MLlib regressors, a data-parallel MLP, a model store.
* ``plans``     -- end-to-end jobs that read a folder of tables and return (and write) results.
* ``streaming`` -- incremental timing statistics over arriving run uploads.
"""

__version__ = "0.1.0"

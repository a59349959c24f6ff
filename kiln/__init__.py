"""kiln: labelled image and vector preparation, training and scoring on Spark.

The library turns raw labelled examples (digit scans, digit archives, plant
photos, streamed feed records, regression pairs) into clean example tables,
splits and batches them reproducibly, trains logistic and dense-network
classifiers, and scores, evaluates, saves and reloads models.  All data work
runs on executors as Spark SQL, MLlib, Arrow-batched NumPy and Structured
Streaming jobs; only model-sized state ever reaches the Spark driver.

Subpackages:

* ``sources``   - readers and cleaners for the stored tables and files
* ``functions`` - column expressions and per-batch NumPy helpers
* ``operators`` - sampling, metrics, logistic models, dense networks
* ``plans``     - the end-to-end jobs, one function per job
* ``streaming`` - feed jobs on Structured Streaming
"""

__version__ = "0.1.0"

"""larder: an incremental food-delivery warehouse built on Spark DataFrames.

Three layers are kept as versioned Parquet tables:

* staging (``stg``): source rows mirrored by key, documents landed as canonical JSON;
* model (``dds``): dimensions with surrogate ids, two versioned (SCD2) dimensions and a
  sales fact;
* marts (``cdm``): the daily restaurant settlement and the monthly courier payouts.

Every step is a DataFrame transformation; reading and writing stay at the edges so the
same code runs in batch and inside Structured Streaming ``foreachBatch``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""Readers of the three source systems: the bonus database, the document store and the
delivery-service API, plus Parquet exports standing in for each of them."""

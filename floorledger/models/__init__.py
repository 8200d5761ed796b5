"""Statistical models of the staged history. All are fitted without sampling, using Spark aggregations or MLlib."""

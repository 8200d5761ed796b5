"""An Apache Spark pipeline for daily gaming-machine data, from CSV files to quality-gated marts."""

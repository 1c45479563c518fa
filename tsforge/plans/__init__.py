"""The jobs: each takes (spark, data_folder) and returns a DataFrame, reading the raw tables of the folder."""

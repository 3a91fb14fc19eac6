"""DataFrame -> DataFrame operators of the ingestion and modelling steps."""

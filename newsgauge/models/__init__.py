"""Model training as Spark jobs: per-series models, pooled random forests, embeddings and clustering."""

"""DataFrame -> DataFrame building blocks: series, features, universe, frames, models."""

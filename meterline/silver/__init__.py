"""The silver layer: a star schema (one trip fact table, six dimensions) and its validation."""

"""Bronze layer: raw rows loaded with a declared schema, with revisions but no cleaning."""

"""Bronze layer: raw change records merged into one table per entity, with an archive tier."""

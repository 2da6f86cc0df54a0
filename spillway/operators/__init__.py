"""DataFrame operators: frame transforms, detection dedup, keyed-table audits and merges,
connected components, proximity joins, near-duplicate search, and sinks."""

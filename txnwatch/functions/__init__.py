"""Column functions: payload parsing, feature derivation, buckets, bands and seeded draws."""

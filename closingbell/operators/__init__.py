"""DataFrame -> DataFrame operators: transforms, checks, profiles, landing and fetch reports."""

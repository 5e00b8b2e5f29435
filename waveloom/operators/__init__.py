"""DataFrame transformations that repair, stage, decode, profile and check survey data."""

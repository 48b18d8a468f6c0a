"""DataFrame transformations parameterized by keys, priorities and naming rules."""

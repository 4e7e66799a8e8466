"""DataFrame transformations. The current time and all limits are passed in as arguments."""

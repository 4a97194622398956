"""Business logic as DataFrame transformations. Nothing here publishes a table or sends a request."""

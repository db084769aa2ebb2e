"""DataFrame transformations. They choose no paths and create no sessions."""

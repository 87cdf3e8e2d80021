"""DataFrame transformations that turn raw bars into a labelled model table."""

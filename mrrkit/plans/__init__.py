"""End-to-end plans: the model chain over a set of sources, the stored-table jobs and the query catalog."""

"""Census reports, return layout and data-quality jobs."""

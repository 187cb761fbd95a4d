"""Reading and writing: the feed, delivered files and warehouse tables."""

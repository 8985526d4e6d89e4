"""Raw input readers and lake table storage."""

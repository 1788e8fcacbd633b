"""DataFrame-to-DataFrame transformations, independent of index storage."""

"""Dashboard metrics, computed for any number of filter combinations at once."""

"""DataFrame transformations. None of them write to a destination or modify sync state."""

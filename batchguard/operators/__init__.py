"""DataFrame transformations that are independent of any feed or storage location."""

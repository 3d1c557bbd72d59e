"""DataFrame transformations that are independent of where their input is stored."""

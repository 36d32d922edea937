"""DataFrame transformations and the models fitted with them."""

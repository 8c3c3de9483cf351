"""Product, rep and customer analytics, implemented as DataFrame transformations."""

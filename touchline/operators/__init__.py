"""DataFrame-to-DataFrame transformations. Operators do not depend on table locations or write output."""

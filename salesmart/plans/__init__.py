"""The refresh pipeline: raw tables, customer and product dimensions, the order fact and the profit aggregate."""

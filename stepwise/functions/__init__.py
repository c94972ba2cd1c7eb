"""Column expressions: vector arithmetic, gradients, finiteness checks, seeded
hashes and Poisson multiplicities.  All are built-in Spark expressions."""

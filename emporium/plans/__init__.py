"""Layer stacks, mart sets and the batch jobs that write them."""

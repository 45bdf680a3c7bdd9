"""An n-gram language model with Katz backoff (Katz, 1987), with distributed training and evaluation."""

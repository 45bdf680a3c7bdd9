"""Shared utilities for corpus operators: array kernels, batching, packed shuffles, sampling and tokenizers."""

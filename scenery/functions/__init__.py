"""Column expressions and small per-task kernels shared by the operators."""

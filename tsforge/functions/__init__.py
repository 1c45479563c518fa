"""Column expressions and Arrow kernels computed per series: the 22 features and their corrected forms."""

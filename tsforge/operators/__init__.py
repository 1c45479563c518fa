"""Reusable DataFrame operators: blocked ordered windows, range joins, metrics, scaling, and per-group model kernels (ridge, boosting with TreeSHAP, isolation forest, the next-step network, distributed FFT)."""

"""Output steps that load inbox files, merge corrections, and write reports and exports.

Each step takes DataFrames and an output folder, and is safe to rerun if interrupted at any point.
"""

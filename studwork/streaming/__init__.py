"""Structured Streaming versions of the batch jobs, built from the same operators.

Each job deduplicates input by ID and commits each micro-batch under its batch ID, so neither late
duplicates nor restarts cause double counting. Duplicates can arrive arbitrarily late, so there is
no watermark and all seen IDs remain in the state store.
"""

"""Operators for reading and editing recorded browser sessions.

Each recording arrives as one row, so a window over its events is bounded by the size of that row.
Deduplicating recordings leaves the events partitioned by ``recording_id``, and the windows in this
package reuse that partitioning. Edits and cues are matched to events in a sorted scan rather than
a range join, so the cost grows with the sum of their row counts instead of the product.
"""

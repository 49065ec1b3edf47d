"""The final state of the streaming tables after replaying the full dataset."""

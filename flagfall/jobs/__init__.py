"""Batch jobs that write to persistent storage. All can be interrupted at any point and rerun."""

"""Writers: text folders, per-task user writers and key-value upserts."""

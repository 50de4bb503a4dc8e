"""The collaboration network of directors who have co-directed films."""

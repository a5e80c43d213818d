"""Re-identification risk after masking, and data releases with stronger privacy protection."""

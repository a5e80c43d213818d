"""Models for evaluating the disclosure risk and utility of de-identified data."""

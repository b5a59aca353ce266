"""The semantic layer: canonical metric definitions and trusted SQL for common questions."""

"""Plan landing files from requests and flatten nested service responses into records."""

from hypothesis import settings

# Use deterministic examples, and disable deadlines because Spark keeps the machine under load.
settings.register_profile("text", deadline=None, derandomize=True, database=None)
settings.load_profile("text")

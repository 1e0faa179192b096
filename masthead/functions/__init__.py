"""Column expressions for text, timestamps, JSON and feed XML. All of them run in the JVM."""

"""Models trained across companies. Spark reduces the data to moments, sketches or small samples."""

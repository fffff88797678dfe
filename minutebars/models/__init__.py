"""Models trained on valid bars. Feature engineering, training and inference all run in Spark."""

"""Models trained on order history: recommendations, segmentation, cancellation risk and demand."""

"""Marketing campaign datasets: audiences, control groups, samples and product recommendations."""

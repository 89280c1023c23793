"""Graph operators: neighbourhoods, degrees, weights, labels and votes."""

"""The official USD exchange rate: rate service response parsing and currency conversion."""

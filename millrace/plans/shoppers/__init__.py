"""The shop's event history: sessions, funnels, shoppers and exports."""

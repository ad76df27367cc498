"""Generic DataFrame operators, independent of the weather and reservoir domain."""

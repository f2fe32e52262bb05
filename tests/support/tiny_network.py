"""A minimal ONNX model for tests, encoded directly as protobuf fields."""


def build_channel_means_model() -> bytes:
    """Build an ONNX model that maps (n, 3, 224, 224) tensors to (n, 3, 1, 1) channel means."""
    float_tensor = _encode_protobuf_field(
        2, _encode_protobuf_field(1, _encode_protobuf_field(1, 1))
    )
    node = (
        _encode_protobuf_field(1, b"pixels")
        + _encode_protobuf_field(2, b"means")
        + _encode_protobuf_field(4, b"GlobalAveragePool")
    )
    graph = (
        _encode_protobuf_field(1, node)
        + _encode_protobuf_field(2, b"channel_means")
        + _encode_protobuf_field(
            11, _encode_protobuf_field(1, b"pixels") + float_tensor
        )
        + _encode_protobuf_field(12, _encode_protobuf_field(1, b"means") + float_tensor)
    )
    ir_version = _encode_protobuf_field(1, 8)
    opset_import = _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    return ir_version + _encode_protobuf_field(7, graph) + opset_import


def _encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a varint or length-delimited field. The integer or byte length must be below 128."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return bytes([field_number << 3 | 2, len(value)]) + value
